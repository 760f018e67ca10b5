"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator; ``corpus_queries`` applies them to the tables of a
folder, and ``corpus_pipeline.py`` at the top of the repository chains five.
"""

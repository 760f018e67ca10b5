"""Made-up sign-ups for the tests: one name three times, out of id order, one without an email."""

SIGN_UPS = [
    (55, "kestrel", "k.second@example.com"),
    (34, "heron", None),
    (13, "kestrel", "k.first@example.com"),
    (89, "tern", "tern@example.com"),
    (70, "kestrel", "k.first@example.com"),
]

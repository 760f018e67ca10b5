"""Named SQL scalar functions kept in the catalog."""

from ledgerlens.functions.sql_functions import (call, define_function, ensure_namespace,
                                               with_function_column)

__all__ = ["call", "define_function", "ensure_namespace", "with_function_column"]

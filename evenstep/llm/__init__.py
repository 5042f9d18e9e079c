"""Operators that turn crawled pages and documents into training data for language models.

All operators follow these conventions:

* Null text is treated as empty, and text is never truncated. Each text must fit in a single task's memory.
* Every input row is a separate document, even if its id is null or duplicated. Where order matters, rows are sorted
  by id, nulls last, with ties broken by content.
* Extra columns never affect an operator, regardless of their names.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

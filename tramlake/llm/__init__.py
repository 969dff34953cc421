"""Operators that turn a web crawl into training data for language models.

Operators resolve input columns by name and ignore all others. ``doc_id`` identifies a document:
in cross-row operators, rows with the same id, including null, get the same result.
Extra columns never collide with internal ones, and empty input produces empty output.
Nothing else in the library depends on this package.
"""

from tramlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

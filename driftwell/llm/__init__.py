"""Operators that prepare text, pages, conversations and embeddings for training language models.

The rest of the library does not depend on this package.
"""

from driftwell.session import register_module_by_value

register_module_by_value(__name__)

"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and layout.

The operators take ``docs``, a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else
in the library depends on this package.
"""

from starloom.session import register_module_by_value

register_module_by_value(__name__)

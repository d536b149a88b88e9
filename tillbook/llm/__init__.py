"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Each operator selects only its required columns, so extra input columns cannot cause name conflicts.
"""

from tillbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

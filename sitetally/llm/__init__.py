"""Text corpus preparation for language model training: scoring, deduplication, decontamination and packing.

Every operator takes documents as a DataFrame with an integer `doc_id` column and a string `text` column.
"""

from sitetally.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

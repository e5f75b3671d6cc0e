"""Text corpus preprocessing for language model training.

Cleaning: ``line_dedup``, ``near_dedup``, ``decontamination``. Scoring: ``quality``, ``toxicity``.
Scanning: ``pii``, ``secret_scan``. Also ``warc`` (web archives), ``neighbours`` (vector search)
and ``mixing`` (weighted source mixing). ``queries`` applies each to a directory of tables.

Operators select only the columns they need, so extra input columns never cause name collisions.
Nothing else in the library depends on this package.
"""

from loanlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

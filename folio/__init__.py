"""folio: Spark-native analytics for comparing PDF text-extraction tools.

Page-level judge scores for several extraction tools are keyed to document
metadata, rolled up to documents, filtered, summarised, reshaped and exported
as lazy DataFrame transformations built from Spark's own functions.

Sub-packages:

- ``functions``: column expressions and schema-role discovery.
- ``sources``: readers for score tables, metadata, file trees and raw CSV batches.
- ``operators``: composable ``DataFrame -> DataFrame`` steps.
- ``plans``: end-to-end jobs over a folder of tables.
- ``streaming``: Structured Streaming jobs over arriving scores.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

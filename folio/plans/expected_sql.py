"""SQL statements of expected results, in the DuckDB dialect, over the input tables as views.

Each job module states what its job returns as plain SQL built from these
fragments; the tests run that SQL in DuckDB and compare it with the Spark
result. The SQL follows the direct definition (join first, then aggregate),
independent of the rewrites the Spark plans use.
"""

from __future__ import annotations

from folio.functions.columns import TOOLS, overall_column
from folio.sources.tables import METADATA_SCHEMA, PAGE_SCORES_SCHEMA

PAGE_COLUMNS = [f.name for f in PAGE_SCORES_SCHEMA.fields]
DOUBLE_COLUMNS = [f.name for f in PAGE_SCORES_SCHEMA.fields if f.dataType.typeName() == "double"]
METRIC_COLUMNS = [c for c in PAGE_COLUMNS if c not in ("pdf_id", "discipline", "page_num", "scored_at")]
META_COLUMNS = [f.name for f in METADATA_SCHEMA.fields if f.name != "discipline"]
OVERALL = [overall_column(t) for t in TOOLS]


def utc_sql(column: str) -> str:
    """A time-zone-aware timestamp as a plain timestamp in UTC, the form Spark returns."""
    return f"({column} AT TIME ZONE 'UTC')"


# Every page-score column, with the score time as a plain UTC timestamp.
PAGE_SELECT = ", ".join(f"{utc_sql(c)} AS {c}" if c == "scored_at" else c for c in PAGE_COLUMNS)
PAGES_SQL = f"SELECT {PAGE_SELECT} FROM page_scores"


def key_sql(id_column: str) -> str:
    return f"'extracted_' || translate({id_column}, '/:.', '___')"


def nan_null_sql(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"


def keyed_pages_sql(nan_as_null: bool = True) -> str:
    cols = [
        f"{nan_null_sql(c)} AS {c}" if nan_as_null and c in DOUBLE_COLUMNS else f"{utc_sql(c)} AS {c}" if c == "scored_at" else c
        for c in PAGE_COLUMNS
    ]
    return f"SELECT {', '.join(cols)}, {key_sql('pdf_id')} AS filename FROM page_scores"


KEYED_METADATA_SQL = f"SELECT *, {key_sql('id_gotriple')} AS filename FROM doc_metadata"



def enriched_sql(nan_as_null: bool = True) -> str:
    return f"""
SELECT p.*, {', '.join('m.' + c for c in META_COLUMNS)}
FROM ({keyed_pages_sql(nan_as_null)}) p
LEFT JOIN ({KEYED_METADATA_SQL}) m
  ON p.filename = m.filename AND p.discipline IS NOT DISTINCT FROM m.discipline
"""


ENRICHED_SQL = enriched_sql()

PAGE_RESULTS_SQL = f"""
SELECT * FROM ({ENRICHED_SQL}) e
WHERE page_num IS NOT NULL AND ({' OR '.join(f'{c} >= 0' for c in OVERALL)})
"""


def _first(column: str) -> str:
    return f"first({column} ORDER BY page_num NULLS LAST, {column}) FILTER (WHERE {column} IS NOT NULL) AS {column}"


_NON_NUMERIC = ["pdf_id", "scored_at"] + [c for c in META_COLUMNS if c != "year"]

DOCUMENT_TABLE_SQL = f"""
SELECT filename, discipline,
  {', '.join(f'avg({c})::DOUBLE AS {c}' for c in METRIC_COLUMNS)},
  avg(year)::DOUBLE AS year,
  {', '.join(_first(c) for c in _NON_NUMERIC)}
FROM ({ENRICHED_SQL}) e
WHERE filename IS NOT NULL AND discipline IS NOT NULL
GROUP BY filename, discipline
"""

DOCUMENT_RESULTS_SQL = f"SELECT * FROM ({DOCUMENT_TABLE_SQL}) d WHERE overall_score_pymupdf IS NOT NULL"


TOOL_VALUES_SQL = "(VALUES " + ", ".join(f"('{t}', {i})" for i, t in enumerate(TOOLS)) + ") AS tl(tool, tool_order)"


def per_tool_sql(column_for_tool) -> str:
    """A CASE picking the column of the row's tool (``tl.tool``)."""
    branches = " ".join(f"WHEN '{t}' THEN {column_for_tool(t)}" for t in TOOLS)
    return f"CASE tl.tool {branches} END"


def round_sql(expr: str, digits: int) -> str:
    """Half away from zero on the shortest decimal form of the double, as Spark's round does."""
    return f"round(round({expr}, 9)::VARCHAR::DECIMAL(38, 12), {digits})::DOUBLE"

"""DuckDB reference implementations of the queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
with normalised as (
    select doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) as text
    from documents
)
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
    doc_id is not distinct from max(doc_id) over copies as kept, sha256(text) as text_sha256
from normalised
window copies as (partition by text)
"""

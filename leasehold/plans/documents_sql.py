"""Reference SQL for the document reports (DuckDB)."""

_VALID = r"""(regexp_full_match(DocumentData, '\[\s*(\d+\s*(,\s*\d+\s*)*)?\]')
  AND list_bool_and(list_transform(
        string_split(regexp_replace(DocumentData, '[\[\]\s]', '', 'g'), ','),
        lambda x: x = '' OR coalesce(TRY_CAST(x AS INTEGER) <= 255, false))))"""
_N_BYTES = r"""CASE WHEN regexp_replace(DocumentData, '[\[\]\s]', '', 'g') = '' THEN 0
  ELSE len(string_split(regexp_replace(DocumentData, '[\[\]\s]', '', 'g'), ',')) END"""

DECODE_TENANCY_DOCUMENTS_SQL = f"""
SELECT Id AS id, TenantId AS tenant_id, FileName AS filename, FileType AS filetype,
       CASE WHEN {_VALID} THEN unhex(array_to_string(list_transform(
            list_filter(string_split(regexp_replace(DocumentData, '[\\[\\]\\s]', '', 'g'), ','), lambda x: x <> ''),
            lambda x: lpad(hex(CAST(x AS INTEGER)), 2, '0')), '')) END AS content,
       CASE WHEN {_VALID} THEN CAST({_N_BYTES} AS INTEGER) END AS n_bytes,
       CASE WHEN {_VALID} THEN sha256(unhex(array_to_string(list_transform(
            list_filter(string_split(regexp_replace(DocumentData, '[\\[\\]\\s]', '', 'g'), ','), lambda x: x <> ''),
            lambda x: lpad(hex(CAST(x AS INTEGER)), 2, '0')), ''))) END AS sha256
FROM tenancy_documents
"""

DOCUMENT_INVENTORY_SQL = f"""
SELECT TenantId AS tenant_id, count(*) AS documents,
       coalesce(sum(CASE WHEN coalesce({_VALID}, false) THEN {_N_BYTES} END), 0) AS decoded_bytes,
       count(*) FILTER (WHERE NOT coalesce({_VALID}, false)) AS undecodable,
       coalesce(list_sort(list(DISTINCT lower(trim(FileType))) FILTER (WHERE FileType IS NOT NULL)), []) AS file_types
FROM tenancy_documents WHERE TenantId IS NOT NULL GROUP BY TenantId
"""

DOCUMENT_TYPE_MISMATCH_SQL = """
WITH d AS (SELECT Id, FileName, FileType,
                  CASE lower(CASE WHEN contains(FileName, '.') THEN regexp_extract(FileName, '\\.([^.]*)$', 1) END)
                       WHEN 'pdf' THEN 'application/pdf' WHEN 'jpg' THEN 'image/jpeg'
                       WHEN 'jpeg' THEN 'image/jpeg' WHEN 'txt' THEN 'text/plain'
                       WHEN 'doc' THEN 'application/msword' END AS expected_type
           FROM tenancy_documents)
SELECT Id AS id, FileName AS filename, FileType AS filetype, expected_type FROM d
WHERE expected_type IS NOT NULL AND (FileType IS NULL OR lower(trim(FileType)) <> expected_type)
"""

"""Stored tenancy documents: decoding, inventory and declared-type checks.

Decoding is built-in column work (see
:mod:`leasehold.functions.documents`), so a 20 KB attachment is decoded
inside the JVM without a round trip through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasehold.functions.documents import byte_values, decode_byte_list
from leasehold.plans.jobs import on_parquet
from leasehold.sources.tables import Tables

# File-name extensions and the MIME type each implies.
EXTENSION_TYPES = {
    "pdf": "application/pdf",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "txt": "text/plain",
    "doc": "application/msword",
}


def decode_tenancy_documents_df(t: Tables) -> DataFrame:
    """Each document's bytes decoded, with size and SHA-256."""
    content = decode_byte_list("DocumentData")
    df = t.tenancy_documents.select(
        F.col("Id").alias("id"), F.col("TenantId").alias("tenant_id"), F.col("FileName").alias("filename"),
        F.col("FileType").alias("filetype"), content.alias("content"))
    return df.select("*", F.length("content").cast("int").alias("n_bytes"),
                     F.sha2("content", 256).alias("sha256"))


def document_inventory_df(t: Tables) -> DataFrame:
    """Per tenant: documents, decodable bytes, undecodable rows, file types."""
    values = byte_values("DocumentData")
    docs = t.tenancy_documents.where(F.col("TenantId").isNotNull()).select(
        "TenantId", F.size(values).alias("n"), values.isNotNull().alias("decodes"), F.lower(F.trim("FileType")).alias("ft"))
    agg = docs.groupBy(F.col("TenantId").alias("tenant_id")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum(F.when(F.col("decodes"), F.col("n"))), F.lit(0)).cast("long").alias("decoded_bytes"),
        F.count_if(~F.col("decodes")).cast("long").alias("undecodable"),
        F.array_sort(F.collect_set("ft")).alias("file_types"))
    return agg


def document_type_mismatch_df(t: Tables) -> DataFrame:
    """Documents whose declared type contradicts their file-name extension."""
    mapping = F.create_map(*[F.lit(x) for kv in EXTENSION_TYPES.items() for x in kv])
    ext = F.when(F.col("FileName").contains("."), F.lower(F.substring_index("FileName", ".", -1)))
    expected = mapping[ext]
    docs = t.tenancy_documents.select(
        F.col("Id").alias("id"), F.col("FileName").alias("filename"), F.col("FileType").alias("filetype"),
        expected.alias("expected_type"))
    declared = F.lower(F.trim("filetype"))
    return docs.where(F.col("expected_type").isNotNull()
                      & (declared.isNull() | (declared != F.col("expected_type"))))



decode_tenancy_documents = on_parquet(decode_tenancy_documents_df)
document_inventory = on_parquet(document_inventory_df)
document_type_mismatch = on_parquet(document_type_mismatch_df)

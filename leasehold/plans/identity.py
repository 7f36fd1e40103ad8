"""Tenant identity: repeated identity numbers and people behind several tenancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.functions.contact import email_is_valid, normal_email
from leasehold.functions.rules import blank_to_null, parse_date
from leasehold.operators.graph import connected_components, star_edges
from leasehold.session import scratch_path
from leasehold.sources.tables import Tables

MASTER_COLUMNS = {
    "first_name": "FirstName", "other_names": "OtherNames", "phone_number": "PhoneNumber", "email_address": "EmailAddress",
    "identification_number": "IdentificationNumber", "employer": "Employer", "next_of_kin_phone": "NextOfKinPhone",
}


def _id_number():
    n = F.upper(F.trim("IdentificationNumber"))
    return F.when(n != "", n)


def shared_identity_numbers_df(t: Tables) -> DataFrame:
    """Identity numbers held by two or more tenancies."""
    ten = t.tenants.select("Id", _id_number().alias("identification_number")).where(
        F.col("identification_number").isNotNull())
    agg = ten.groupBy("identification_number").agg(F.array_sort(F.collect_set("Id")).alias("tenancy_ids"))
    agg = agg.withColumn("tenancy_count", F.size("tenancy_ids").cast("long"))
    return agg.where(F.col("tenancy_count") >= 2).select("identification_number", "tenancy_count", "tenancy_ids")


def people(t: Tables, checkpoint: bool = True) -> DataFrame:
    """``(vertex, component)``: each tenancy and the smallest one linked to it by a shared
    identity number, phone number (9+ digits) or valid e-mail, followed transitively."""
    digits = F.regexp_replace("PhoneNumber", r"[^0-9]", "")
    email = normal_email("EmailAddress")
    ten = t.tenants.select(
        F.col("Id").alias("vertex"), _id_number().alias("idn"),
        F.when(F.length(digits) >= 9, digits).alias("phone"),
        F.when(email_is_valid(email), email).alias("email"))
    edges = (star_edges(ten, "vertex", "idn").unionByName(star_edges(ten, "vertex", "phone"))
             .unionByName(star_edges(ten, "vertex", "email")))
    return connected_components(ten.select("vertex"), edges, checkpoint=checkpoint)


def tenant_identity_clusters_df(t: Tables, checkpoint: bool = True) -> DataFrame:
    """Each tenancy's cluster of tenancies that belong to the same person, and the cluster's size."""
    comp = people(t, checkpoint)
    sizes = t.tenants.select(F.col("Id").alias("vertex")).join(comp, "vertex").groupBy("component").agg(
        F.count(F.lit(1)).alias("cluster_size"))
    out = t.tenants.select(F.col("Id").alias("vertex")).join(comp, "vertex").join(sizes, "component")
    return out.select(F.col("vertex").alias("tenancy_id"), F.col("component").alias("cluster_id"),
                      F.col("cluster_size").cast("long"))


def master_records(tenants: DataFrame, links: DataFrame) -> DataFrame:
    """One row per person of ``links`` (tenancy_id, person_id), each detail from the latest tenancy that has it.

    The latest tenancy began last; those without a readable start come after all others, and the greater Id wins a tie.
    """
    rows = tenants.select("Id", parse_date("TenancyFrom").alias("since"),
                          *[blank_to_null(c).alias(name) for name, c in MASTER_COLUMNS.items()])
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("since", "Id", c)))[c].alias(c) for c in MASTER_COLUMNS]
    return rows.join(links, rows["Id"] == links["tenancy_id"]).groupBy("person_id").agg(
        F.array_sort(F.collect_set("Id")).alias("tenancy_ids"), *latest)


def person_master(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the table ``persons`` and the table ``tenancy_persons``, which leads from each tenancy to its person.

    Both go to new folders under ``target``; the result is ``persons`` as written.
    """
    t, target = Tables.parquet(spark, root), target or scratch_path(spark, "person-master")
    people(t).select(F.col("vertex").alias("tenancy_id"), F.col("component").alias("person_id")).write.parquet(
        f"{target}/tenancy_persons")
    master_records(t.tenants, spark.read.parquet(f"{target}/tenancy_persons")).write.parquet(f"{target}/persons")
    return spark.read.parquet(f"{target}/persons")


def shared_identity_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Identity numbers held by two or more tenancies."""
    return shared_identity_numbers_df(Tables.parquet(spark, root))


def tenant_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of tenancies that belong to the same person."""
    return tenant_identity_clusters_df(Tables.parquet(spark, root))

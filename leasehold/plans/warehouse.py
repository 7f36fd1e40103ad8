"""The warehouse tables, described as data, and the one function that builds them.

Two warehouses are built from the same extracts:

* **v1** (full refresh) keeps the historical column spellings, including the
  misspelled ``Tenencyid`` and ``Recieptamount``; its apartment dimension keeps
  the apartment's own foreign keys, and its invoice fact pairs every invoice
  row with each receipt row that names it.
* **v2** (daily load) uses snake case; its apartment dimension takes key values
  from the matched lookup rows, so an unknown building becomes null.

A table is a base source, optional left lookups and an ordered column map.
Lookup joins read only the lookup key, so they change the result only when a
lookup key is repeated (each repeat doubles the matching rows), exactly as the
warehouse has always behaved. Values are copied unchanged except the tenancy
dates, which are typed by the shared date rule.

All builders take a :class:`~leasehold.sources.Tables` and return a lazy
DataFrame; nothing is collected. With ``by_day=True`` every lookup also
matches on ``extract_date`` and the output gains ``load_date``, which builds
the daily tables of many extract days in one set-based job.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasehold.functions.rules import parse_date
from leasehold.operators.joins import join_chained_lookups, left_join_many
from leasehold.operators.projection import project_conform, rename_keys
from leasehold.sources.tables import Tables


@dataclass(frozen=True)
class Lookup:
    """A left lookup: ``table.Id`` matched against the base column ``fk``.
    ``matched_as`` keeps the matched lookup key under a name (v2 style)."""
    table: str
    fk: str
    matched_as: str | None = None


@dataclass(frozen=True)
class Children:
    """A one-to-many left join: rows of ``table`` whose ``fk`` equals the base
    ``Id``; ``columns`` maps output names to child columns."""
    table: str
    fk: str
    columns: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    base: str
    columns: tuple[tuple[str, str], ...]
    lookups: tuple[Lookup, ...] = ()
    children: Children | None = None
    dates: frozenset[str] = field(default_factory=frozenset)
    key_rename: str | None = None

    @property
    def target(self) -> str:
        return self.name.split("_", 1)[1]

    def required_columns(self) -> dict[str, set[str]]:
        """Source columns this table needs, per source table."""
        need: dict[str, set[str]] = {self.base: set()}
        for _, src in self.columns:
            if src in {lk.matched_as for lk in self.lookups}:
                continue
            need[self.base].add("Id" if src == self.key_rename else src)
        for lk in self.lookups:
            need[self.base].add(lk.fk)
            need.setdefault(lk.table, set()).add("Id")
        if self.children:
            need[self.base].add("Id")
            need.setdefault(self.children.table, set()).update(
                {self.children.fk, *[c for _, c in self.children.columns]})
        return need


def _cols(*pairs: str) -> tuple[tuple[str, str], ...]:
    """``"out=Src"`` pairs, or a bare name that is both."""
    out = []
    for p in pairs:
        dst, _, src = p.partition("=")
        out.append((dst, src or dst))
    return tuple(out)


TENANCY_DATES = frozenset({"TenancyFrom", "TenancyTo"})

V1_TABLES: tuple[TableSpec, ...] = (
    TableSpec("v1_dim_tenants", "tenants", _cols(
        "tenant_id=Id", "Firstname=FirstName", "Othername=OtherNames", "Gender",
        "Phonenumber=PhoneNumber", "Emailaddress=EmailAddress",
        "Identificationtypeid=IdentificationTypeId", "Identificationnumber=IdentificationNumber",
        "Employer", "Jobdescription=JobDescription", "Nextofkinname=NextOfKinName",
        "Nextofkinphone=NextOfKinPhone", "Nextofkinemail=NextOfKinEmail", "Apartmentid=ApartmentId",
        "tenancy_from=TenancyFrom", "tenancy_to=TenancyTo", "Status", "tenancyNo=TenancyNo"),
        lookups=(Lookup("identification_types", "IdentificationTypeId"),), dates=TENANCY_DATES),
    TableSpec("v1_dim_apartments", "apartments", _cols(
        "apartment_id=Id", "building_id=BuildingId", "Floor", "apartmentNumber=ApartmentNumber",
        "apartmenttype_id=ApartmentTypeId", "Monthlyrent=MonthlyRent", "Deposit",
        "Electricitymeterno=ElectricityMeterNo", "Watermeterno=WaterMeterNo"),
        lookups=(Lookup("buildings", "BuildingId"), Lookup("apartment_types", "ApartmentTypeId"))),
    TableSpec("v1_dim_buildings", "buildings", _cols(
        "building_id=Id", "Buildingname=BuildingName", "Buildingnumber=BuildingNumber",
        "Physicaladdress=PhysicalAddress", "Paybillnumber=PayBillNumber")),
    TableSpec("v1_dim_apartmenttypes", "apartment_types", _cols("apartmenttype_id=Id", "Description")),
    TableSpec("v1_dim_identificationtypes", "identification_types",
              _cols("identification_type_id=Id", "Description")),
    TableSpec("v1_dim_mpesastatements", "mobile_statements", _cols(
        "MpesaId", "TransactionDate", "amount=Amount", "transactionType=TransactionType",
        "tenantid=TenantId")),
    TableSpec("v1_dim_tenancydocuments", "tenancy_documents", _cols(
        "document_id=Id", "tenantId=TenantId", "documentData=DocumentData", "Filename=FileName",
        "Filetype=FileType")),
    TableSpec("v1_fact_invoices", "invoices", _cols(
        "invoice_id=Id", "Tenencyid=TenancyId", "Apartmentid=ApartmentId", "Invoicedate=InvoiceDate",
        "Status", "dueDate=DueDate", "Arrearamount=ArrearAmount"),
        children=Children("receipts", "InvoiceId", (("PaidAmount", "ReceiptAmount"),))),
    TableSpec("v1_fact_receipts", "receipts", _cols(
        "receipt_id=Id", "InvoiceId", "Transactiondate=TransactionDate", "Paymentmode=PaymentMode",
        "Recieptamount=ReceiptAmount")),
    TableSpec("v1_fact_utilitybills", "utility_bills", _cols(
        "utility_bill_id=Id", "Tenantid=TenantId", "Water", "Electricity", "Garbage", "Others")),
    TableSpec("v1_fact_exits", "tenancy_exits", _cols(
        "exit_id=Id", "Tenancyid=TenancyId", "Exitdate=ExitDate", "Effectivedate=EffectiveDate",
        "Depositpayable=DepositPayable", "Status", "Charges", "Datepaid=DatePaid",
        "Netrefundable=NetRefundable")),
)

V2_TABLES: tuple[TableSpec, ...] = (
    TableSpec("v2_dim_tenants", "tenants", _cols(
        "id=tenant_Id", "first_name=FirstName", "other_name=OtherNames", "gender=Gender",
        "phone_number=PhoneNumber", "email_address=EmailAddress",
        "identification_type_id=IdentificationTypeId",
        "identification_number=IdentificationNumber", "employer=Employer",
        "job_description=JobDescription", "next_of_kin_name=NextOfKinName",
        "next_of_kin_phone=NextOfKinPhone", "next_of_kin_email=NextOfKinEmail",
        "apartment_id=ApartmentId", "tenancy_from=TenancyFrom", "tenancy_to=TenancyTo",
        "status=Status", "tenancy_no=TenancyNo"),
        lookups=(Lookup("identification_types", "IdentificationTypeId"),), dates=TENANCY_DATES,
        key_rename="tenant_Id"),
    TableSpec("v2_dim_apartments", "apartments", _cols(
        "id=apartment_Id", "building_id=building_Id", "floor=Floor",
        "apartment_number=ApartmentNumber", "apartment_type_id=apartmentType_Id",
        "monthly_rent=MonthlyRent", "deposit=Deposit", "electricity_meter_no=ElectricityMeterNo",
        "water_meter_no=WaterMeterNo"),
        lookups=(Lookup("buildings", "BuildingId", "building_Id"),
                 Lookup("apartment_types", "ApartmentTypeId", "apartmentType_Id")),
        key_rename="apartment_Id"),
    TableSpec("v2_dim_buildings", "buildings", _cols(
        "id=building_Id", "building_name=BuildingName", "building_number=BuildingNumber",
        "physical_address=PhysicalAddress", "paybill_number=PayBillNumber"),
        key_rename="building_Id"),
    TableSpec("v2_dim_apartmenttypes", "apartment_types",
              _cols("id=apartmentType_Id", "description=Description"), key_rename="apartmentType_Id"),
    TableSpec("v2_dim_identificationtypes", "identification_types",
              _cols("id=identificationType_Id", "description=Description"),
              key_rename="identificationType_Id"),
    TableSpec("v2_dim_tenancydocuments", "tenancy_documents", _cols(
        "id=tenancyDocument_Id", "tenant_id=TenantId", "document_data=DocumentData",
        "filename=FileName", "filetype=FileType"), key_rename="tenancyDocument_Id"),
    TableSpec("v2_fact_exits", "tenancy_exits", _cols(
        "id=exit_Id", "exit_no=ExitNo", "exit_date=ExitDate", "tenancy_id=TenancyId",
        "effective_date=EffectiveDate", "deposit_payable=DepositPayable", "status=Status",
        "charges=Charges", "date_paid=DatePaid", "net_refundable=NetRefundable"),
        key_rename="exit_Id"),
    TableSpec("v2_fact_invoices", "invoices", _cols(
        "id=invoice_Id", "invoice_no=InvoiceNo", "invoice_date=InvoiceDate", "tenancy_id=TenancyId",
        "cancelled_by=CancelledBy", "created_by=CreatedBy", "status=Status", "due_date=DueDate",
        "apartment_no=ApartmentNo", "building_no=BuildingNo", "id_number=IdNumber",
        "arrear_amount=ArrearAmount"), key_rename="invoice_Id"),
    TableSpec("v2_fact_receipts", "receipts", _cols(
        "id=receipt_Id", "receipt_no=ReceiptNo", "transaction_date=TransactionDate",
        "tenancy_id=TenancyId", "reference_no=ReferenceNo", "payment_mode=PaymentMode",
        "receipt_amount=ReceiptAmount", "captured_by=CapturedBy", "narration=Narration",
        "status=Status", "id_number=IdNumber", "paybill_no=PayBillNo"), key_rename="receipt_Id"),
    TableSpec("v2_fact_utilitybills", "utility_bills", _cols(
        "id=Id", "tenant_id=TenantId", "water=Water", "electricity=Electricity", "garbage=Garbage",
        "others=Others", "building_name=BuildingName", "apartment_no=ApartmentNo",
        "id_number=IdNumber", "status=Status")),
    TableSpec("v2_fact_invoiceitems", "invoice_items", _cols(
        "id=Id", "invoice_id=InvoiceId", "item=Item", "amount=Amount", "narration=Narration")),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in V1_TABLES + V2_TABLES}

# Targets of the full refresh, in write order.
FULL_REFRESH_TABLES = tuple(s.name for s in V1_TABLES)
# Targets of the daily load, in write order; tenancy documents are built but
# written only on request.
DAILY_TABLES = ("v2_dim_tenants", "v2_dim_apartments", "v2_dim_buildings", "v2_dim_apartmenttypes",
                "v2_dim_identificationtypes", "v2_fact_exits", "v2_fact_invoices",
                "v2_fact_receipts", "v2_fact_utilitybills", "v2_fact_invoiceitems")
DAILY_OPTIONAL_TABLES = ("v2_dim_tenancydocuments",)


def required_columns(names: Iterable[str]) -> dict[str, set[str]]:
    """Union of the source columns that the named tables need."""
    need: dict[str, set[str]] = {}
    for n in names:
        for table, cols in SPECS[n].required_columns().items():
            need.setdefault(table, set()).update(cols)
    return need


def build_table(spec: TableSpec | str, tables: Tables, by_day: bool = False) -> DataFrame:
    """Build one warehouse table from the sources in ``tables``."""
    spec = SPECS[spec] if isinstance(spec, str) else spec
    base = tables[spec.base]
    key = "Id"
    if spec.key_rename:
        base = rename_keys(base, {"Id": spec.key_rename})
        key = spec.key_rename
    df = join_chained_lookups(
        base, [(tables[lk.table], lk.fk, "Id", lk.matched_as) for lk in spec.lookups],
        also_equal=["extract_date"] if by_day else [])
    if spec.children:
        child = tables[spec.children.table]
        child_cols = [F.col(c).alias(out) for out, c in spec.children.columns]
        parent_keys, child_keys = [key], [spec.children.fk]
        if by_day:
            # a child row pairs only with parent rows of its own extract day
            parent_keys.append("extract_date")
            child_keys.append("extract_date")
        df = left_join_many(df, child, parent_keys, child_keys, child_cols)
    df = df.withColumns({c: parse_date(c) for c in spec.dates})
    columns = [(src, out) for out, src in spec.columns]
    columns += [(out, out) for out, _ in (spec.children.columns if spec.children else ())]
    return project_conform(df, [*columns, ("extract_date", "load_date")] if by_day else columns)


def build_tables(names: Iterable[str], tables: Tables, by_day: bool = False) -> dict[str, DataFrame]:
    """Build several tables; every plan is analysed before it is returned, so a
    missing column fails here rather than during a later write."""
    built = {n: build_table(n, tables, by_day=by_day) for n in names}
    for df in built.values():
        _ = df.schema  # analysing the plan resolves every column now
    return built


def _table_job(name: str):
    def job(spark, root: str) -> DataFrame:
        return build_table(name, Tables.parquet(spark, root))
    job.__name__ = name
    job.__doc__ = f"Build ``{name}`` from the Parquet sources under ``root``."
    return job


v1_dim_tenants = _table_job("v1_dim_tenants")
v1_dim_apartments = _table_job("v1_dim_apartments")
v1_dim_buildings = _table_job("v1_dim_buildings")
v1_dim_apartmenttypes = _table_job("v1_dim_apartmenttypes")
v1_dim_identificationtypes = _table_job("v1_dim_identificationtypes")
v1_dim_mpesastatements = _table_job("v1_dim_mpesastatements")
v1_dim_tenancydocuments = _table_job("v1_dim_tenancydocuments")
v1_fact_invoices = _table_job("v1_fact_invoices")
v1_fact_receipts = _table_job("v1_fact_receipts")
v1_fact_utilitybills = _table_job("v1_fact_utilitybills")
v1_fact_exits = _table_job("v1_fact_exits")
v2_dim_tenants = _table_job("v2_dim_tenants")
v2_dim_apartments = _table_job("v2_dim_apartments")
v2_dim_buildings = _table_job("v2_dim_buildings")
v2_dim_apartmenttypes = _table_job("v2_dim_apartmenttypes")
v2_dim_identificationtypes = _table_job("v2_dim_identificationtypes")
v2_dim_tenancydocuments = _table_job("v2_dim_tenancydocuments")
v2_fact_exits = _table_job("v2_fact_exits")
v2_fact_invoices = _table_job("v2_fact_invoices")
v2_fact_receipts = _table_job("v2_fact_receipts")
v2_fact_utilitybills = _table_job("v2_fact_utilitybills")
v2_fact_invoiceitems = _table_job("v2_fact_invoiceitems")

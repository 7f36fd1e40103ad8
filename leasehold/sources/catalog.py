"""The twelve raw sources: their columns, types and file names.

Every source carries ``extract_date``, the daily extract folder the row came
in. Ids and foreign keys are 64-bit integers and ``Floor`` an integer; every
other column is text as exported, including dates and money.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

S, L, I = StringType(), LongType(), IntegerType()

# Columns of each source, in export order, with their types.
SOURCE_COLUMNS: dict[str, list[tuple[str, object]]] = {
    "apartment_types": [("Id", L), ("Description", S)],
    "identification_types": [("Id", L), ("Description", S)],
    "buildings": [("Id", L), ("BuildingName", S), ("BuildingNumber", S), ("PhysicalAddress", S),
                  ("PayBillNumber", S)],
    "apartments": [("Id", L), ("BuildingId", L), ("Floor", I), ("ApartmentNumber", S),
                   ("ApartmentTypeId", L), ("MonthlyRent", S), ("Deposit", S),
                   ("ElectricityMeterNo", S), ("WaterMeterNo", S)],
    "tenants": [("Id", L), ("FirstName", S), ("OtherNames", S), ("Gender", S), ("PhoneNumber", S),
                ("EmailAddress", S), ("IdentificationTypeId", L), ("IdentificationNumber", S),
                ("Employer", S), ("JobDescription", S), ("NextOfKinName", S), ("NextOfKinPhone", S),
                ("NextOfKinEmail", S), ("ApartmentId", L), ("TenancyFrom", S), ("TenancyTo", S),
                ("Status", S), ("TenancyNo", S)],
    "tenancy_exits": [("Id", L), ("ExitNo", S), ("ExitDate", S), ("TenancyId", L),
                      ("EffectiveDate", S), ("DepositPayable", S), ("Status", S), ("Charges", S),
                      ("DatePaid", S), ("NetRefundable", S)],
    "invoices": [("Id", L), ("InvoiceNo", S), ("InvoiceDate", S), ("TenancyId", L),
                 ("CancelledBy", S), ("CreatedBy", S), ("Status", S), ("DueDate", S),
                 ("ApartmentNo", S), ("BuildingNo", S), ("IdNumber", S), ("ArrearAmount", S),
                 ("ApartmentId", L)],
    "invoice_items": [("Id", L), ("InvoiceId", L), ("Item", S), ("Amount", S), ("Narration", S)],
    "receipts": [("Id", L), ("ReceiptNo", S), ("TransactionDate", S), ("TenancyId", L),
                 ("ReferenceNo", S), ("PaymentMode", S), ("ReceiptAmount", S), ("CapturedBy", S),
                 ("Narration", S), ("Status", S), ("IdNumber", S), ("PayBillNo", S),
                 ("InvoiceId", L)],
    "mobile_statements": [("MpesaId", S), ("TransactionDate", S), ("Amount", S),
                          ("TransactionType", S), ("TenantId", L)],
    "utility_bills": [("Id", L), ("TenantId", L), ("Water", S), ("Electricity", S), ("Garbage", S),
                      ("Others", S), ("BuildingName", S), ("ApartmentNo", S), ("IdNumber", S),
                      ("Status", S)],
    "tenancy_documents": [("Id", L), ("TenantId", L), ("DocumentData", S), ("FileName", S),
                          ("FileType", S)],
}

SOURCES: tuple[str, ...] = tuple(SOURCE_COLUMNS)

# File names of the full-refresh layout, ``<prefix><Name>.csv``.
FIXED_PREFIX_FILES = {
    "tenants": "Tenants", "identification_types": "IdentificationTypes",
    "apartments": "Apartments", "tenancy_exits": "Exits", "invoices": "Invoices",
    "receipts": "Receipts", "utility_bills": "UtilityBills", "invoice_items": "InvoiceItems",
    "apartment_types": "ApartmentTypes", "buildings": "Buildings",
    "mobile_statements": "MpesaStatements", "tenancy_documents": "TenancyDocuments",
}

# File names of the daily layout, ``<root>/<yyyy-MM-dd>/<name>.csv``; the
# daily extract has no mobile-money statements.
DATED_FOLDER_FILES = {
    "tenants": "tenants", "identification_types": "identificationtypes",
    "apartments": "apartments", "buildings": "buildings", "apartment_types": "apartmenttypes",
    "tenancy_exits": "exits", "invoices": "invoices", "invoice_items": "invoiceitems",
    "receipts": "receipts", "tenancy_documents": "tenancydocuments",
    "utility_bills": "utilitybills",
}

# The key column of each source: Id, or the transaction code for statements.
KEY_COLUMN = {name: cols[0][0] for name, cols in SOURCE_COLUMNS.items()}


def source_schema(name: str, with_extract_date: bool = True) -> StructType:
    fields = [StructField(c, t, True) for c, t in SOURCE_COLUMNS[name]]
    if with_extract_date:
        fields.append(StructField("extract_date", DateType(), True))
    return StructType(fields)

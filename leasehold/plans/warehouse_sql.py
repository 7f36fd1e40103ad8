"""Reference SQL for the warehouse tables, written independently of the specs
in :mod:`leasehold.plans.warehouse`. Tests run each statement in DuckDB over
views named after the sources and compare it with the built table."""

from leasehold.functions.sql import sql_date

V1_DIM_TENANTS_SQL = f"""
SELECT t.Id AS tenant_id, t.FirstName AS Firstname, t.OtherNames AS Othername, t.Gender,
       t.PhoneNumber AS Phonenumber, t.EmailAddress AS Emailaddress,
       t.IdentificationTypeId AS Identificationtypeid, t.IdentificationNumber AS Identificationnumber,
       t.Employer, t.JobDescription AS Jobdescription, t.NextOfKinName AS Nextofkinname,
       t.NextOfKinPhone AS Nextofkinphone, t.NextOfKinEmail AS Nextofkinemail,
       t.ApartmentId AS Apartmentid, {sql_date('t.TenancyFrom')} AS tenancy_from,
       {sql_date('t.TenancyTo')} AS tenancy_to, t.Status, t.TenancyNo AS tenancyNo
FROM tenants t LEFT JOIN identification_types i ON t.IdentificationTypeId = i.Id
"""

V1_DIM_APARTMENTS_SQL = """
SELECT a.Id AS apartment_id, a.BuildingId AS building_id, a.Floor, a.ApartmentNumber AS apartmentNumber,
       a.ApartmentTypeId AS apartmenttype_id, a.MonthlyRent AS Monthlyrent, a.Deposit,
       a.ElectricityMeterNo AS Electricitymeterno, a.WaterMeterNo AS Watermeterno
FROM apartments a
LEFT JOIN buildings b ON a.BuildingId = b.Id
LEFT JOIN apartment_types t ON a.ApartmentTypeId = t.Id
"""

V1_DIM_BUILDINGS_SQL = """
SELECT Id AS building_id, BuildingName AS Buildingname, BuildingNumber AS Buildingnumber,
       PhysicalAddress AS Physicaladdress, PayBillNumber AS Paybillnumber
FROM buildings
"""

V1_DIM_APARTMENTTYPES_SQL = "SELECT Id AS apartmenttype_id, Description FROM apartment_types"

V1_DIM_IDENTIFICATIONTYPES_SQL = "SELECT Id AS identification_type_id, Description FROM identification_types"

V1_DIM_MPESASTATEMENTS_SQL = """
SELECT MpesaId, TransactionDate, Amount AS amount, TransactionType AS transactionType,
       TenantId AS tenantid
FROM mobile_statements
"""

V1_DIM_TENANCYDOCUMENTS_SQL = """
SELECT Id AS document_id, TenantId AS tenantId, DocumentData AS documentData, FileName AS Filename,
       FileType AS Filetype
FROM tenancy_documents
"""

V1_FACT_INVOICES_SQL = """
SELECT i.Id AS invoice_id, i.TenancyId AS Tenencyid, i.ApartmentId AS Apartmentid,
       i.InvoiceDate AS Invoicedate, i.Status, i.DueDate AS dueDate, i.ArrearAmount AS Arrearamount,
       r.ReceiptAmount AS PaidAmount
FROM invoices i LEFT JOIN receipts r ON r.InvoiceId = i.Id
"""

V1_FACT_RECEIPTS_SQL = """
SELECT Id AS receipt_id, InvoiceId, TransactionDate AS Transactiondate, PaymentMode AS Paymentmode,
       ReceiptAmount AS Recieptamount
FROM receipts
"""

V1_FACT_UTILITYBILLS_SQL = """
SELECT Id AS utility_bill_id, TenantId AS Tenantid, Water, Electricity, Garbage, Others
FROM utility_bills
"""

V1_FACT_EXITS_SQL = """
SELECT Id AS exit_id, TenancyId AS Tenancyid, ExitDate AS Exitdate, EffectiveDate AS Effectivedate,
       DepositPayable AS Depositpayable, Status, Charges, DatePaid AS Datepaid,
       NetRefundable AS Netrefundable
FROM tenancy_exits
"""

V2_DIM_TENANTS_SQL = f"""
SELECT t.Id AS id, t.FirstName AS first_name, t.OtherNames AS other_name, t.Gender AS gender,
       t.PhoneNumber AS phone_number, t.EmailAddress AS email_address,
       t.IdentificationTypeId AS identification_type_id,
       t.IdentificationNumber AS identification_number, t.Employer AS employer,
       t.JobDescription AS job_description, t.NextOfKinName AS next_of_kin_name,
       t.NextOfKinPhone AS next_of_kin_phone, t.NextOfKinEmail AS next_of_kin_email,
       t.ApartmentId AS apartment_id, {sql_date('t.TenancyFrom')} AS tenancy_from,
       {sql_date('t.TenancyTo')} AS tenancy_to, t.Status AS status, t.TenancyNo AS tenancy_no
FROM tenants t LEFT JOIN identification_types i ON t.IdentificationTypeId = i.Id
"""

V2_DIM_APARTMENTS_SQL = """
SELECT a.Id AS id, b.Id AS building_id, a.Floor AS floor, a.ApartmentNumber AS apartment_number,
       t.Id AS apartment_type_id, a.MonthlyRent AS monthly_rent, a.Deposit AS deposit,
       a.ElectricityMeterNo AS electricity_meter_no, a.WaterMeterNo AS water_meter_no
FROM apartments a
LEFT JOIN buildings b ON a.BuildingId = b.Id
LEFT JOIN apartment_types t ON a.ApartmentTypeId = t.Id
"""

V2_DIM_BUILDINGS_SQL = """
SELECT Id AS id, BuildingName AS building_name, BuildingNumber AS building_number,
       PhysicalAddress AS physical_address, PayBillNumber AS paybill_number
FROM buildings
"""

V2_DIM_APARTMENTTYPES_SQL = "SELECT Id AS id, Description AS description FROM apartment_types"

V2_DIM_IDENTIFICATIONTYPES_SQL = "SELECT Id AS id, Description AS description FROM identification_types"

V2_DIM_TENANCYDOCUMENTS_SQL = """
SELECT Id AS id, TenantId AS tenant_id, DocumentData AS document_data, FileName AS filename,
       FileType AS filetype
FROM tenancy_documents
"""

V2_FACT_EXITS_SQL = """
SELECT Id AS id, ExitNo AS exit_no, ExitDate AS exit_date, TenancyId AS tenancy_id,
       EffectiveDate AS effective_date, DepositPayable AS deposit_payable, Status AS status,
       Charges AS charges, DatePaid AS date_paid, NetRefundable AS net_refundable
FROM tenancy_exits
"""

V2_FACT_INVOICES_SQL = """
SELECT Id AS id, InvoiceNo AS invoice_no, InvoiceDate AS invoice_date, TenancyId AS tenancy_id,
       CancelledBy AS cancelled_by, CreatedBy AS created_by, Status AS status, DueDate AS due_date,
       ApartmentNo AS apartment_no, BuildingNo AS building_no, IdNumber AS id_number,
       ArrearAmount AS arrear_amount
FROM invoices
"""

V2_FACT_RECEIPTS_SQL = """
SELECT Id AS id, ReceiptNo AS receipt_no, TransactionDate AS transaction_date, TenancyId AS tenancy_id,
       ReferenceNo AS reference_no, PaymentMode AS payment_mode, ReceiptAmount AS receipt_amount,
       CapturedBy AS captured_by, Narration AS narration, Status AS status, IdNumber AS id_number,
       PayBillNo AS paybill_no
FROM receipts
"""

V2_FACT_UTILITYBILLS_SQL = """
SELECT Id AS id, TenantId AS tenant_id, Water AS water, Electricity AS electricity, Garbage AS garbage,
       Others AS others, BuildingName AS building_name, ApartmentNo AS apartment_no,
       IdNumber AS id_number, Status AS status
FROM utility_bills
"""

V2_FACT_INVOICEITEMS_SQL = """
SELECT Id AS id, InvoiceId AS invoice_id, Item AS item, Amount AS amount, Narration AS narration
FROM invoice_items
"""

WAREHOUSE_SQL = {
    "v1_dim_tenants": V1_DIM_TENANTS_SQL,
    "v1_dim_apartments": V1_DIM_APARTMENTS_SQL,
    "v1_dim_buildings": V1_DIM_BUILDINGS_SQL,
    "v1_dim_apartmenttypes": V1_DIM_APARTMENTTYPES_SQL,
    "v1_dim_identificationtypes": V1_DIM_IDENTIFICATIONTYPES_SQL,
    "v1_dim_mpesastatements": V1_DIM_MPESASTATEMENTS_SQL,
    "v1_dim_tenancydocuments": V1_DIM_TENANCYDOCUMENTS_SQL,
    "v1_fact_invoices": V1_FACT_INVOICES_SQL,
    "v1_fact_receipts": V1_FACT_RECEIPTS_SQL,
    "v1_fact_utilitybills": V1_FACT_UTILITYBILLS_SQL,
    "v1_fact_exits": V1_FACT_EXITS_SQL,
    "v2_dim_tenants": V2_DIM_TENANTS_SQL,
    "v2_dim_apartments": V2_DIM_APARTMENTS_SQL,
    "v2_dim_buildings": V2_DIM_BUILDINGS_SQL,
    "v2_dim_apartmenttypes": V2_DIM_APARTMENTTYPES_SQL,
    "v2_dim_identificationtypes": V2_DIM_IDENTIFICATIONTYPES_SQL,
    "v2_dim_tenancydocuments": V2_DIM_TENANCYDOCUMENTS_SQL,
    "v2_fact_exits": V2_FACT_EXITS_SQL,
    "v2_fact_invoices": V2_FACT_INVOICES_SQL,
    "v2_fact_receipts": V2_FACT_RECEIPTS_SQL,
    "v2_fact_utilitybills": V2_FACT_UTILITYBILLS_SQL,
    "v2_fact_invoiceitems": V2_FACT_INVOICEITEMS_SQL,
}

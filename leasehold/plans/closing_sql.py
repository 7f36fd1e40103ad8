"""Reference SQL for the month-end closing (DuckDB): every close looks at all extracts up to its day."""

from leasehold.functions.sql import sql_date, sql_label, sql_money0, sql_month

MONTH_END_CLOSE_SQL = f"""
WITH m AS (SELECT CAST(x AS DATE) AS month, CAST(x + INTERVAL 1 MONTH + INTERVAL 4 DAY AS DATE) AS close_day
           FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) s(x)),
     i AS (SELECT month, close_day, Id, Status, {sql_month(sql_date('InvoiceDate'))} AS dated
           FROM m JOIN invoices ON extract_date <= close_day
           QUALIFY row_number() OVER (PARTITION BY month, Id ORDER BY extract_date DESC) = 1),
     c AS (SELECT month, sum({sql_money0('l.Amount')}) AS total,
                  sum({sql_money0('l.Amount')}) FILTER (WHERE dated = month) AS within
           FROM i JOIN (SELECT DISTINCT * FROM invoice_items) l ON l.InvoiceId = i.Id AND l.extract_date <= close_day
           WHERE coalesce({sql_label('Status')}, '') <> 'cancelled' AND dated <= month GROUP BY month),
     r AS (SELECT month, Status, ReceiptAmount, {sql_month(sql_date('TransactionDate'))} AS dated
           FROM m JOIN receipts ON extract_date <= close_day
           QUALIFY row_number() OVER (PARTITION BY month, Id ORDER BY extract_date DESC) = 1),
     p AS (SELECT month, sum({sql_money0('ReceiptAmount')}) AS total,
                  sum({sql_money0('ReceiptAmount')}) FILTER (WHERE dated = month) AS within
           FROM r WHERE {sql_label('Status')} = 'posted' AND dated <= month GROUP BY month),
     b AS (SELECT month, coalesce(c.within, 0) AS charges, coalesce(p.within, 0) AS payments,
                  coalesce(c.total, 0) - coalesce(p.total, 0) AS closing
           FROM m LEFT JOIN c USING (month) LEFT JOIN p USING (month)),
     o AS (SELECT *, lag(closing, 1, 0) OVER (ORDER BY month) AS opening FROM b)
SELECT month, opening, charges, payments, closing - opening - charges + payments AS adjustments, closing FROM o
"""

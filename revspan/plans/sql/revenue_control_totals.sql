SELECT CAST((SELECT sum(recognised_revenue_nzd) FROM fact) AS DECIMAL(30,2)) AS fact_total,
       CAST((SELECT sum(revenue_nzd) FROM billed) AS DECIMAL(30,2)) AS invoice_total,
       (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM billed) AS billable_months

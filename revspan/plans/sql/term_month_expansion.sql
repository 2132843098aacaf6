SELECT * FROM term_months

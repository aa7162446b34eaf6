SELECT
    invoice_id, date_id,
    s.gross_income::DECIMAL(5, 2) AS gross_margin_percentage, s.gross_margin_percentage::DECIMAL(10, 2) AS gross_income
FROM nds_sales s
WHERE abs(s.gross_margin_percentage - (total - tax_5_percent - cogs)) <= 0.01
    AND abs(s.gross_income - (total - tax_5_percent - cogs)) > 0.01
    AND abs(s.gross_income) < 1000

"""DuckDB SQL equivalents of the ``plans.web`` jobs that can be expressed in SQL."""

PDF_BOOK_TEXTS = """
SELECT url, count(*) AS n_pages, greatest(max(page_no), 0) - count(*) FILTER (page_no >= 1) AS n_gaps,
    string_agg(coalesce(page_text, ''), ' ' ORDER BY page_no) AS book_text
FROM (SELECT DISTINCT * FROM pdf_pages) GROUP BY url"""

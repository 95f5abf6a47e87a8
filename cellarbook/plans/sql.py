"""SQL statements of the stage tables, written for DuckDB over the raw tables.

Each statement states what a stage returns in plain SQL, so that tests can
compare the Spark jobs with an independent engine over the same Parquet
files. NaN is spelled out: the engines disagree on whether NaN is missing,
and the jobs read NaN as missing.
"""

ERP_CLEAN_SQL = """
SELECT DISTINCT CAST(product_id AS INTEGER) AS product_id,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       stock_quantity,
       stock_status
FROM erp_catalog
WHERE product_id IS NOT NULL AND NOT isnan(product_id)
"""

WEB_CLEAN_SQL = """
SELECT DISTINCT sku AS id_web,
       CASE WHEN isnan(total_sales) THEN NULL ELSE total_sales END AS total_sales,
       post_title,
       post_type
FROM web_export
WHERE sku IS NOT NULL AND post_type = 'product'
"""

LIAISON_CLEAN_SQL = """
SELECT DISTINCT CAST(product_id AS INTEGER) AS product_id, id_web
FROM product_links
WHERE product_id IS NOT NULL AND NOT isnan(product_id) AND id_web IS NOT NULL
"""

MERGED_SQL = """
SELECT e.product_id,
       l.id_web,
       w.post_title AS nom_produit,
       e.price,
       COALESCE(w.total_sales, 0) AS total_sales,
       e.price * COALESCE(w.total_sales, 0) AS chiffre_affaires
FROM erp_clean e
JOIN liaison_clean l ON e.product_id = l.product_id
JOIN web_clean w ON l.id_web = w.id_web
"""

SCORED_SQL = """
SELECT m.*,
       CASE WHEN s.n >= 2 AND s.sd <> 0 AND m.price IS NOT NULL
            THEN round((m.price - s.mean) / s.sd, 9) END AS z_score
FROM merged m,
     (SELECT avg(price) AS mean, stddev_samp(price) AS sd, count(price) AS n FROM merged) s
"""

CLASSIFIED_SQL = """
SELECT *,
       CASE WHEN z_score > 2 THEN 'premium' WHEN z_score <= 2 THEN 'ordinary' END AS price_class
FROM scored
"""


def with_stages(select: str, *, upto: str = "classified") -> str:
    """Prefix a statement with the stage tables as common table expressions."""
    stages = [
        ("erp_clean", ERP_CLEAN_SQL),
        ("web_clean", WEB_CLEAN_SQL),
        ("liaison_clean", LIAISON_CLEAN_SQL),
        ("merged", MERGED_SQL),
        ("scored", SCORED_SQL),
        ("classified", CLASSIFIED_SQL),
    ]
    names = [n for n, _ in stages]
    keep = stages[: names.index(upto) + 1]
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in keep)
    return f"WITH {ctes}\n{select}"

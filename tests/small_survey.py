"""A survey of a few made-up responses, with values at every limit, written as the tables that the jobs read."""

import datetime

from wavespark.sources.tables import TABLE_SCHEMAS, table_path

USUAL = {
    "received_at": datetime.datetime(2021, 1, 1),
    "submitted_raw": "14/12/2018 10:00:00",
    "age": 40.0,
    "gender": "Male",
    "city": "Aachen",
    "experience_raw": "5",
    "level": "Senior",
    "company_size": "10-50",
    "company_type": "Product",
}
RULES = [
    (1, "company_size", "whole", 1, "11-50", "10-50"),
    (2, "company_type", "whole", 1, "Agency", "Consulting / Agency"),
    (3, "tech", "regex", 1, "Pyrhon", "Python"),
    (4, "tech", "whole", 1, "JS", "Javascript"),
]


def write_survey(spark, root, waves, rules=RULES):
    """`waves` has per year a list of responses: a dict of the answers that differ from the usual ones."""
    for year in (2018, 2019, 2020):
        schema = TABLE_SCHEMAS[f"survey_{year}"]
        rows = [tuple((USUAL | r).get(c) for c in schema.names) for r in waves.get(year, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(root, f"survey_{year}"))
    spark.createDataFrame(rules, TABLE_SCHEMAS["recode_rules"]).coalesce(1).write.parquet(table_path(root, "recode_rules"))
    return root

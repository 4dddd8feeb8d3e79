"""DuckDB SQL equivalents of the queries in :mod:`dealwake.plans.quality`."""

from dealwake.catalog import ACCOUNTS, DEAL_STAGES, SEED_TABLES
from dealwake.plans.shared_sql import union_per_table

CHECK_UNIQUE = union_per_table(lambda table: f"""
    SELECT '{table.name}' AS table_name, '{table.natural_key}' AS column_name,
           {table.natural_key} AS value, count(*) AS occurrences
    FROM {table.name} WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1""")

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT id, '{name}' AS column_name FROM accounts WHERE {name} IS NULL"
    for name in ACCOUNTS.required
)

CHECK_ACCEPTED_VALUES = f"SELECT id, opportunity_id, deal_stage FROM deals WHERE deal_stage NOT IN {DEAL_STAGES}"

_FOREIGN_KEY_VALUES = union_per_table(
    lambda table: f"""
    SELECT id, '{table.natural_key}' AS column_name, {table.natural_key} AS value
    FROM deals WHERE value IS NOT NULL""",
    SEED_TABLES,
)

_PARENT_KEY_VALUES = union_per_table(
    lambda table: f"SELECT '{table.natural_key}' AS column_name, {table.natural_key} AS value FROM {table.name}",
    SEED_TABLES,
)

CHECK_FOREIGN_KEYS = f"SELECT * FROM ({_FOREIGN_KEY_VALUES}) ANTI JOIN ({_PARENT_KEY_VALUES}) USING (column_name, value)"

CHECK_AMBIGUOUS_NAMES = f"""
SELECT column_name, value, count(*) AS occurrences
FROM ({_PARENT_KEY_VALUES}) SEMI JOIN ({_FOREIGN_KEY_VALUES}) USING (column_name, value) GROUP BY ALL HAVING count(*) > 1"""

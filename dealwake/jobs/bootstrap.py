"""Create replicas for tables with no declared schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.operators.schema import (
    INFERRED_TYPES,
    MAX_COLUMNS_CONF,
    infer_columns,
    get_max_columns,
)
from dealwake.stores.replica import RESERVED_COLUMNS, Replica
from dealwake.stores.warehouse import Warehouse
from dealwake.workspace import materialize


def create_inferred_replicas(warehouse: Warehouse, messages_df: DataFrame) -> DataFrame:
    """Infer each table's schema from its change events and create an empty replica if none exists.

    Returns the inferred columns. As with all replicas, the primary key is the bigint ``id`` from the messages.
    """
    inferred_df = materialize(infer_columns(messages_df, warehouse.tables))
    data_columns_df = inferred_df.where(~F.col("column_name").isin(*RESERVED_COLUMNS))
    max_columns = get_max_columns(messages_df)
    column_rows = sorted(
        data_columns_df.where(F.col("position") <= max_columns + 1).collect(),
        key=lambda column: column.position,
    )
    if column_rows and column_rows[-1].position > max_columns:
        raise ValueError(
            f"The changes of {column_rows[-1].table_name} have more fields than {MAX_COLUMNS_CONF} allows"
        )

    for table in warehouse.tables:
        table_columns = (
            column for column in column_rows if column.table_name == table.name
        )
        if columns := {
            column.column_name: INFERRED_TYPES[column.column_type]
            for column in table_columns
        }:
            Replica(
                warehouse.spark,
                warehouse.path("replicas", table.name),
                replace(table, columns=columns),
            ).create()
    return inferred_df

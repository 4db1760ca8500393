"""Declared schemas of the twelve input tables."""

from collections.abc import Collection

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it in another type."""


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    # Restaurant
    "purchases": _table(customer_id=_ID, order_date=_DATE, product_id=_ID),
    "menu": _table(product_id=_ID, product_name=_TEXT, price=_INT),
    "members": _table(customer_id=_ID, joindate=_DATE),
    # Pizza delivery
    "customer_orders": _table(
        order_id=_ID,
        customer_id=_ID,
        pizza_id=_ID,
        exclusions=_TEXT,
        extras=_TEXT,
        order_time=_TIME,
    ),
    "runner_orders": _table(
        order_id=_ID,
        runner_id=_ID,
        pickup_time=_TIME,
        distance=DecimalType(6, 1),
        duration=_INT,
    ),
    "runners": _table(runner_id=_ID, registration_date=_DATE),
    "pizza_names": _table(pizza_id=_ID, pizza_name=_TEXT),
    "pizza_recipes": _table(pizza_id=_ID, toppings=_TEXT),
    "pizza_toppings": _table(topping_id=_ID, topping_name=_TEXT),
    "rating_table": _table(order_id=_ID, rating=ByteType()),
    "rating_submissions": _table(
        submission_id=_ID, order_id=_ID, rating=_INT, submitted_at=_TIME
    ),
    # Subscription service
    "subscriptions": _table(
        change_id=_ID, customer_id=_ID, start_time=_TIME, plan_name=_TEXT
    ),
}


def check_schema(
    table: str,
    file: str,
    actual_schema: StructType,
    partition_columns: Collection[str] = (),
) -> None:
    """Raise `SchemaMismatch` listing every declared column that is missing from a file or has the wrong type.

    Column order and extra columns are ignored. Partition columns are read as their declared types.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        actual_type = (
            field.dataType
            if field.name in partition_columns
            else actual_types.get(field.name)
        )
        if actual_type is None:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{table}.{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"{'; '.join(errors)} (in {file})")

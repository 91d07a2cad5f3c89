"""Input schema definitions and schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rollbook.errors import SchemaError

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
RATIO = DecimalType(12, 6)
DAYS = DecimalType(9, 4)

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]

# A summary row has two school slots with the same columns: primary (p_) and secondary (s_).
_SLOT_TYPES = dict(
    school=TEXT,
    school_id=INTEGER,
    nine_date=DATE,
    pct=RATIO,
    absent_days=DAYS,
    sched_days=INTEGER,
)
_SUMMARY_TYPES = dict(
    student_number=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    **{f"{slot}_{name}": dtype for slot in "ps" for name, dtype in _SLOT_TYPES.items()},
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "attendance_summary": _build_schema(**_SUMMARY_TYPES),
    "summary_history": _build_schema(
        **_SUMMARY_TYPES, extract_date=DATE, loaded_at=TIME
    ),
    "daily_absence": _build_schema(
        person_id=ID,
        student_number=TEXT,
        calendar_id=ID,
        school=TEXT,
        day_no=INTEGER,
        absence=DAYS,
        school_date=DATE,
        loaded_at=TIME,
    ),
    "enrollment": _build_schema(
        person_id=ID, calendar_id=ID, service_type=TEXT, start_date=DATE, end_date=DATE
    ),
    "person": _build_schema(person_id=ID, student_number=TEXT, current_identity_id=ID),
    "person_identity": _build_schema(
        identity_id=ID, person_id=ID, last_name=TEXT, first_name=TEXT
    ),
    "attribute_value": _build_schema(
        custom_id=ID,
        person_id=ID,
        attribute_id=ID,
        value=TEXT,
        updated_at=TIME,
        district_id=ID,
    ),
    "attribute_def": _build_schema(attribute_id=ID, name=TEXT, attribute_group=TEXT),
    "district": _build_schema(district_id=ID),
    "school_calendar": _build_schema(
        calendar_id=ID,
        school_id=INTEGER,
        school=TEXT,
        school_level=TEXT,
        first_date=DATE,
        last_date=DATE,
    ),
}

STUDENT_NUMBER = "student_number"
NAME_COLUMNS = ["last_name", "first_name"]
PRIMARY_SLOT_COLUMNS = [f"p_{name}" for name in _SLOT_TYPES]
SECONDARY_SLOT_COLUMNS = [f"s_{name}" for name in _SLOT_TYPES]
SUMMARY_COLUMNS = SCHEMAS["attendance_summary"].fieldNames()
STORE_COLUMNS = SCHEMAS["attribute_value"].fieldNames()


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the table's declared columns, raising ``SchemaError`` if any is missing or mistyped.

    Extra columns are dropped. Narrower numeric types are upcast, since that is lossless.
    """
    expected_schema = SCHEMAS[table_name]
    if df.schema == expected_schema:
        return df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _can_upcast(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in expected_schema
        )
    )


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return actual == expected

"""Read and write CSV files with a header line, for downstream jobs and external tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.functions.parsing import parse_date
from wardledger.functions.sql import quoted

# RFC 4180 quoting with no whitespace trimming, so that any string round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
# Multiline CSV is not splittable (one task per file), so cap the file size.
_ROWS_PER_FILE = 1_000_000

# A leading zero indicates a code, such as a ZIP or provider number, and rules out numeric types.
_INTEGER_PATTERN = r"\A[+-]?(?:0|[1-9][0-9]*)\z"
_NUMBER_PATTERN = (
    r"\A[+-]?(?:(?:0|[1-9][0-9]*)(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
)
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header line and no index column."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that have a header line.

    With a schema, the read fails on a mismatched header or a value of the wrong type.
    Without one, types are inferred from all values; see `infer_types`.
    """
    if schema is not None:
        return _create_csv_reader(spark).schema(schema).csv(path)
    raw_df = read_csv_as_text(spark, path)
    return apply_types(raw_df, infer_types(raw_df))


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that have a header line, with every column as a string."""
    return _create_csv_reader(spark).csv(path)


def _create_csv_reader(spark: SparkSession):
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def _candidate_casts(column: str) -> dict[str, Column]:
    """Return a cast to each candidate type, narrowest first. Invalid values cast to null."""
    quoted_column = quoted(column)

    def cast_if_matches(pattern: str, data_type: str) -> Column:
        return F.expr(
            f"if({quoted_column} RLIKE r'{pattern}', try_cast({quoted_column} AS {data_type}), NULL)"
        )

    return {
        "bigint": cast_if_matches(_INTEGER_PATTERN, "BIGINT"),
        "double": cast_if_matches(_NUMBER_PATTERN, "DOUBLE"),
        "date": F.coalesce(
            cast_if_matches(_ISO_DATE_PATTERN, "DATE"), parse_date(column)
        ),
        "boolean": cast_if_matches(_BOOLEAN_PATTERN, "BOOLEAN"),
    }


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column, in a single pass.

    Unlike Spark's `inferSchema`, this keeps zero-padded codes as strings and recognizes
    month/day/year dates. All-null columns remain strings.
    """
    values_df = df.unpivot([], list(map(quoted, df.columns)), "name", "value").dropna()
    type_matches = [
        F.when(value.isNotNull(), dtype)
        for dtype, value in _candidate_casts("value").items()
    ]
    types_df = values_df.select(
        "name", F.coalesce(*type_matches, F.lit("string"))
    ).distinct()
    types_by_column = {name: set() for name in df.columns}
    for name, dtype in types_df.collect():
        types_by_column[name].add(dtype)
    return {name: _common_type(dtypes) for name, dtypes in types_by_column.items()}


def _common_type(dtypes: set[str]) -> str:
    if dtypes == {"bigint", "double"}:
        return "double"
    return min(dtypes) if len(dtypes) == 1 else "string"


def apply_types(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Cast string columns to the types returned by `infer_types`."""
    casts = {
        name: _candidate_casts(name)[dtype]
        for name, dtype in column_types.items()
        if dtype != "string"
    }
    return df.withColumns(casts)

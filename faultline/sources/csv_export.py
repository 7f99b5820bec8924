"""CSV exports for spreadsheets and other systems, written so that every string value round-trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultline.sources.storage import Storage

# Quotes are escaped by doubling and whitespace is preserved. Null is written as an empty field, an empty string as "".
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite the export in a folder. Reading its part files in name order preserves the input's sort order."""
    Storage(df.sparkSession, folder).check_replaceable(folder)
    df.write.mode("overwrite").options(**_DIALECT).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read an export, failing on a mismatched header or a malformed record."""
    # By default the reader also parses "" as null. A null sentinel that matches no value keeps them distinct.
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(
        folder,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )

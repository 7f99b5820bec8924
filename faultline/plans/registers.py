"""Convert and consolidate overlapping per-site equipment registers, which arrive as JSON arrays."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import json_text
from faultline.plans.silver import parse_register_lines
from faultline.sources.scratch import materialize
from faultline.sources.storage import Storage
from faultline.sources.warehouse import Warehouse
from faultline.tables import Table

logger = logging.getLogger(__name__)

REJECTED_REGISTERS = Table("quality.refused_registers", {"file_name": "string"})


def convert_registers(
    warehouse: Warehouse, documents: DataFrame, folder: str
) -> DataFrame:
    """Convert JSON array documents (file_name, raw_json) to JSON lines for the silver load, overwriting ``folder``.

    A document that is not a well-formed array of objects is rejected in full, including any valid leading objects,
    and recorded in :data:`REJECTED_REGISTERS`. Returns each ``raw_line`` with its ``file_name`` and ``element_no``.
    """
    Storage(warehouse.spark, folder).check_replaceable(folder)
    arrays = documents.select(
        "file_name", json_text.array_objects(F.col("raw_json")).alias("objects")
    )
    elements = materialize(
        arrays.select(
            "file_name",
            F.isnull("objects").alias("refused"),
            F.posexplode_outer("objects").alias("index", "raw_line"),
        ).hint("rebalance")
    )
    if first_rejected := warehouse.store(
        REJECTED_REGISTERS, elements.filter("refused")
    ).first():
        logger.warning(
            "%s is no array of objects; see %s for all",
            first_rejected.file_name,
            REJECTED_REGISTERS.name,
        )

    lines = elements.filter(F.isnotnull("index"))
    lines.select("raw_line").write.mode("overwrite").text(folder)
    return lines.select(
        "file_name", (F.col("index") + 1).alias("element_no"), "raw_line"
    )


def consolidate_registers(documents: DataFrame, equipments: DataFrame) -> DataFrame:
    """Return the name and group found in the most files for each ID in ``documents``; ties go to the lowest value.

    ``versions`` counts the ID's distinct records, and ``agreeing_files`` counts the files containing the selected one.
    ``status`` is 'new' if the ID is not in the stored register, 'confirmed' if the selected record is, else 'differs'.
    """
    record_cols = ["equipment_id", "name", "group_name"]
    lines = documents.select(
        "file_name",
        F.explode(json_text.array_objects(F.col("raw_json"))).alias("raw_line"),
    )
    entries = parse_register_lines(lines.hint("rebalance")).select(
        *record_cols, "file_name"
    )
    versions = (
        entries.unionByName(equipments, allowMissingColumns=True)
        .filter(F.isnotnull("equipment_id"))
        .distinct()
        .groupBy(record_cols)
        .agg(
            F.count("file_name").alias("files"),
            F.bool_or(F.isnull("file_name")).alias("stored"),
        )
    )
    status = (
        F.when(F.col("best.stored"), "confirmed")
        .when(F.col("known"), "differs")
        .otherwise("new")
    )
    return (
        versions.groupBy("equipment_id")
        .agg(
            F.min(F.struct(-F.col("files"), "name", "group_name", "stored")).alias(
                "best"
            ),
            F.count_if(F.col("files") > 0).alias("versions"),
            F.max("files").alias("agreeing_files"),
            F.bool_or("stored").alias("known"),
        )
        .filter(F.col("versions") > 0)
        .select(
            "equipment_id",
            "best.name",
            "best.group_name",
            "versions",
            "agreeing_files",
            status.alias("status"),
        )
    )

"""Reading Avro files under a later version of the contract they were written by.

A later contract may add fields with a default, rename fields (``aliases``), leave fields out and widen types,
by Avro's rules of schema resolution. Files stay as they are. Every file carries the contract it was
written by, and all of these are checked before any row is read.
"""

from __future__ import annotations

import json
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession

from larder.sources.contracts import ContractError
from larder.sources.sinks import AVRO_FORMAT


def stored_schemas(spark: SparkSession, path: str, readers: int = 16) -> dict[str, str]:
    """The Avro schemas that the files under ``path`` were written by, each with one of its files.

    Only the head of each file is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    found, listed = [], root.getFileSystem(conf).listFiles(root, True)
    while listed.hasNext():
        file = listed.next().getPath()
        if file.getName().endswith(".avro"):
            found.append(file)

    def schema(file) -> tuple[str, str]:
        head = jvm.org.apache.avro.file.DataFileReader(
            jvm.org.apache.avro.mapred.FsInput(file, conf), jvm.org.apache.avro.generic.GenericDatumReader())
        try:
            return head.getSchema().toString(), file.toString()
        finally:
            head.close()

    with ThreadPool(readers) as pool:
        return dict(pool.imap_unordered(schema, found))


def read_under_contract(spark: SparkSession, path: str, contract: str) -> DataFrame:
    """The Avro files under ``path`` with the fields of ``contract``, an Avro record schema.

    Raises ContractError, before any row is read, if there are no files or some can't be read under it: a
    type is narrower than the stored one, or a field is new and has no default. The name of the record doesn't matter."""
    stored = stored_schemas(spark, path)
    if not stored:
        raise ContractError(f"no Avro files in {path}")
    wanted = json.loads(contract)
    names = {(s.get("namespace", "") + "." + s["name"]).lstrip(".") for s in map(json.loads, stored)}
    wanted["aliases"] = sorted({*wanted.get("aliases", []), *names} - {wanted["name"]})
    parse = spark.sparkContext._jvm.org.apache.avro.Schema.Parser
    reader = parse().parse(json.dumps(wanted))
    compatibility = spark.sparkContext._jvm.org.apache.avro.SchemaCompatibility
    for schema, file in stored.items():
        found = compatibility.checkReaderWriterCompatibility(reader, parse().parse(schema))
        if found.getType().toString() != "COMPATIBLE":
            reasons = "; ".join(f"{i.getType()} at {i.getLocation()}" for i in found.getResult().getIncompatibilities())
            raise ContractError(f"{file} can't be read under contract {wanted['name']}: {reasons}")
    return spark.read.format(AVRO_FORMAT).option("avroSchema", json.dumps(wanted)).option("recursiveFileLookup", "true").load(path)

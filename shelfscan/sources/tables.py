"""Declared-schema readers for the captured tables.

Each table is read with its declared ``StructType``. Before that, the schema stored in
the Parquet footers is compared with the declaration, and a file whose columns differ
in name or type is refused: Spark would otherwise fill a missing column with NULLs. Every
file of a table is checked, because Spark takes the schema of a folder from one of them.
Only footers are read for the check, so it costs no scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfscan import schemas


# Footers read at once. They are small, and reading them is mostly waiting for the store.
_FOOTER_READERS = 32


class SchemaMismatchError(ValueError):
    """A stored file does not have the declared columns."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType, path: str) -> None:
    """Raise unless ``stored`` has exactly the declared column names and types."""
    stored_fields = {f.name: f.dataType for f in stored.fields}
    declared_fields = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(declared_fields) - set(stored_fields))
    extra = sorted(set(stored_fields) - set(declared_fields))
    wrong = sorted(name for name, dtype in declared_fields.items()
                   if name in stored_fields and not _same_type(stored_fields[name], dtype))
    if missing or extra or wrong:
        raise SchemaMismatchError(
            f"{path}: columns do not match the declared schema "
            f"(missing {missing}, unexpected {extra}, wrong type {wrong})"
        )


def _stored_columns(spark: SparkSession, file: str) -> frozenset[str]:
    """The columns in the footer of one Parquet file, as the format describes them."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return frozenset(str(field) for field in reader.getFileMetaData().getSchema().getFields())
    finally:
        reader.close()


def check_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise unless every Parquet file at ``path`` has exactly the columns of ``schema``.

    Files with equal footers are compared with the declaration once.
    """
    files = spark.read.parquet(path).inputFiles()
    if len(files) <= 1:
        layouts = {file: file for file in files} or {path: path}
    else:
        with ThreadPoolExecutor(_FOOTER_READERS) as readers:
            layouts = dict(zip(readers.map(lambda file: _stored_columns(spark, file), files), files))
    for file in layouts.values():
        check_schema(spark.read.parquet(file).schema, schema, file)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, refusing files with other columns."""
    check_files(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "categories"), schemas.CATEGORIES)


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "listing_pages"), schemas.LISTING_PAGES)


def card_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "card_texts"), schemas.CARD_TEXTS)


def crawl_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "crawl_cards"), schemas.CRAWL_CARDS)


def offer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "offer_feed"), schemas.OFFER_FEED)


def stored_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "stored_products"), schemas.PRODUCTS)


def table_stream_path(tables_dir: str, name: str) -> str:
    """A path that a file stream accepts for table ``name`` (a file or a folder of files).

    A stream source must name a folder or a glob, never a single file, so the last
    character is written as a one-letter class.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"

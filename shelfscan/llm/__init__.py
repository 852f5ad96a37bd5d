"""Operations for preparing text corpora: deduplication, filtering, tokenising, packing.

Each module holds one operation as DataFrame -> DataFrame functions, and beside it the
job of the form ``(spark, tables_dir) -> DataFrame`` that applies it to a stored table.
"""

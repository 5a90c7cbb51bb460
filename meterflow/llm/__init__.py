"""Training-data operators over document and conversation tables.

Each module holds one operator with its general interface and a thin function
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""

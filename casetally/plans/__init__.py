"""Predefined query plans over a folder of input tables.

Every public function takes ``(spark, folder)`` and returns a DataFrame. Functions that write data
also accept an ``output`` folder, which defaults to a new scratch folder. Each module has a
companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

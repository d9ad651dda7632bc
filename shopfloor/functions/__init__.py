"""Column expressions: text, phone, weight, date, number, UUID and duration rules.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from built-in Spark functions, so they run inside whole-stage code generation
with no Python in the executors.
"""

"""oplake: analytics over extracts of operational databases, built on Spark DataFrames.

Subpackages:

- ``sources``   typed readers of the raw extracts and table writers
- ``functions`` Column expressions (time zones, log positions, sizes, text)
- ``operators`` DataFrame-to-DataFrame building blocks (change logs, mart,
  mutations, constraints, layout, search, logs, profiling)
- ``plans``     runnable jobs that read a folder of tables and return a DataFrame
- ``streaming`` Structured Streaming runners built from the same operators
"""

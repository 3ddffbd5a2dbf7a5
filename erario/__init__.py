"""erario: a Spark-native lakehouse for federal expenditure postings.

Raw CSV files and staged postings land in a dated bronze layer, are cleaned
into a typed silver table, modelled as a gold star schema (four code
dimensions, a time dimension and a month-partitioned fact) and answered with
read-only SQL and ready-made spending reports whose money is shown in reais.

Everything is built from DataFrame and Spark SQL operations:

* ``erario.functions`` - column expressions (money, codes, periods, names, text)
* ``erario.sources``   - readers and writers (CSV lines, bronze days, lake tables)
* ``erario.operators`` - DataFrame -> DataFrame steps (cleaning, star schema,
  checked broadcasts, partitioning, graph components, entity resolution)
* ``erario.plans``     - jobs, reports, quality checks, estimates and samples
* ``erario.streaming`` - incremental silver, running monthly totals, late postings
* ``erario.run``       - one ``(spark, tables_dir)`` entry per job or report
* ``python -m erario`` - the same jobs and reports from the command line
"""

__version__ = "0.1.0"

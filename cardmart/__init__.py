"""cardmart: card-payment analytics on Apache Spark.

The package turns raw store, device and transaction exports of a card-payment
provider into a dimensional model (staged tables, dimensions, bridges, two
fact tables and marts), keeps it current with keyed merges and row history,
checks its quality and answers business questions over it.  Every step is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.

Layout:
    functions/  column expressions (cleaning, pseudonyms, time arithmetic)
    sources/    raw table readers, workbook and delimited-file loaders, table store
    operators/  reusable DataFrame operators (merge, history, quality, top-n, graph)
    plans/      the model layers and the questions asked of them
    streaming/  Structured Streaming versions of the ingest and running measures
    jobs        one entry point per question, taking (spark, data_dir)
"""

__version__ = "0.1.0"

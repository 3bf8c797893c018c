"""casetrail: a Spark-native warehouse and analytics engine for linked case records.

Police reports (crimes), court cases and corrections records arrive as three JSON
feeds.  The library cleanses and validates them into bronze, silver and gold layers
(batch or Structured Streaming), builds a star schema of twelve dimensions and a
case-grain fact, answers a catalogue of filterable reports, and fits clustering,
classification and topic models with MLlib.

Layout:
    functions/  column expressions (cleansing, IDs, dates, rounding)
    operators/  generic DataFrame -> DataFrame building blocks
    sources/    readers and writers (feeds, landing lines, layers, exports)
    plans/      the feeds' rules, the star, the reports and the models
    streaming/  Structured Streaming jobs over the feeds
    ml/         model features, fits, evaluations and their jobs
    llm/        preparing text corpora for language-model training
    jobs.py     every job as a function of (SparkSession, input folder)
"""

__version__ = "0.1.0"

"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents, pages or conversations, and
stands on its own: URL rules, preference pairs, benchmark decontamination, learned
quality rules, a quality discriminant, licence scans, sequence packing, toxicity,
secret scans and near-duplicate detection.  Every module also has a job of the form
``job(spark, data_dir)`` that applies the operation to the tables of a folder.
"""

"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface, followed by the
job that applies it to a folder of tables. Text is processed whole, in blocks
of bounded memory, inside Spark tasks; anything that depends on the whole
corpus (counts, first occurrences, groups) goes through Spark shuffles.
"""

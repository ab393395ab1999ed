"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over any DataFrame of texts;
``jobs`` applies them to a folder of tables.  Texts are handled in Arrow batches inside
tasks, so memory follows the batch and not the corpus.
"""

"""Jobs that prepare text corpora for language-model training.

Each operator is a module with a general interface over DataFrames;
:mod:`outagelens.llm.queries` applies them to the tables of a data folder.
"""

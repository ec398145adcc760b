"""Operators that prepare text corpora for language-model training.

Near and exact duplicate removal, benchmark decontamination, toxicity scoring,
URL rules, source mixing, token files and WARC archives. Nothing outside this
subpackage imports it.
"""

"""Operators that prepare documents and web pages for language-model training.

Each module holds one operator with its own general interface;
``queries`` applies them to whole tables.
"""

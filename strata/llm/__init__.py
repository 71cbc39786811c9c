"""Operators that turn raw documents and chats into language-model training data.

Each module holds one operator; ``queries`` applies them to a folder of tables.
"""

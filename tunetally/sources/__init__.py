"""Readers and writers for exports, datasets, intermediate results and relational databases."""

"""Readers that load tables, JSON documents and bank files into typed DataFrames."""

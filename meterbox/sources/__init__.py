"""Readers: named tables, monthly file lists, CSV text, JSON documents."""

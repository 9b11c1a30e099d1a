"""Diagnostic queries that explain a figure by showing one step of its calculation."""

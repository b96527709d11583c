"""Readers for the landed feed, saved feed responses, boundary files and the warehouse."""

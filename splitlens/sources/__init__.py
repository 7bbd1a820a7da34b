"""Readers and writers: activity, requests, uploaded unit tables, the results store and exports."""

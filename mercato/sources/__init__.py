"""Readers: store tables, the warehouse drop folder and message queues."""

"""Writers for report files, tables and delivery outcomes."""

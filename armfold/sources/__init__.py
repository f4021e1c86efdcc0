"""Reading tables, decoding raw records and writing outputs."""

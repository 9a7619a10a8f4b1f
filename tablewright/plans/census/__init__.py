"""Census responses: parsing, reports and preprocessing for modelling."""

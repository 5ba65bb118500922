"""Reading the landed tables and writing Bronze, Silver and Gold outputs."""

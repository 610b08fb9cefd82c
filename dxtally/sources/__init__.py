"""Reading extracts, catalogues and workbooks; writing result tables."""

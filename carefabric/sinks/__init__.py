"""Writers of documents to exact file names."""

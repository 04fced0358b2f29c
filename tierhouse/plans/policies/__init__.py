"""Policy documents: chunking, keyword and vector retrieval, and extractive question answering."""

"""Jobs that process crawled pages, page ranks and page visits."""

"""DataFrame-to-DataFrame operators over pages, redirects, links and the link graph."""

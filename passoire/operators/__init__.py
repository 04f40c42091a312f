"""DataFrame -> DataFrame steps of the certificate pipeline and its reports."""

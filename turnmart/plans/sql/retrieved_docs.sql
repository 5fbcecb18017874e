FROM ${document_fact}

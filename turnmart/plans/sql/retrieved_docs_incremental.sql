FROM ${merged_documents}

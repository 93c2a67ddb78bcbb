from indicator_mart.llm.cli import main

main()

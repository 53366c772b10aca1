from docledger.cli import main

main()
